"""Statistical models of pages, sessions, users and channels, fitted and applied on Spark."""
