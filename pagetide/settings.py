"""Per-site configuration: names, goals, attribution rules and reporting thresholds."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from importlib import resources
from pathlib import Path

from pyspark.sql import SparkSession

from pagetide.rules import Rule, parse_rules

SETTINGS_KEY = "spark.pagetide.settings"


def _read_resource(name: str) -> str:
    return (resources.files(__package__) / name).read_text(encoding="utf-8")


DEFAULT_RULES = parse_rules(
    tomllib.loads(_read_resource("default_rules.toml"))["attribution"]
)


@dataclass(frozen=True)
class Site:
    """Configuration for a tracked site.

    Attributes:
        host: Hostname used to filter the site's URLs and label its reports.
        title_suffix: Brand suffix stripped from page titles in reports.
        download_goal: Event name that counts as a download, if the site tracks one.
        form_goal: Event name that counts as a form submission, if the site tracks one.
        other_goals: Additional event names that count as conversions.
        people_path: URL path of the staff pages, which are excluded from content pages.
        not_found_title: Title of the error page, without the suffix.
        schema_block: 1-based index of the schema script that holds the page's metadata.
        follow_redirects: Whether the catalog uses the target page's metadata for a redirected URL.
        min_page_views: Minimum views within one load for a title and URL to be catalogued.
        min_region_views: Minimum views per page and day for a region to be reported.
        min_referral_sessions: Minimum sessions per page and day for an outlet to be reported.
        engaged_seconds: Minimum engagement time for a view to count as engaged.
        rules: Attribution correction rules. The `[[attribution]]` tables of a settings file apply to all its sites.
    """

    host: str
    title_suffix: str
    download_goal: str | None = None
    form_goal: str | None = None
    other_goals: tuple[str, ...] = ()
    people_path: str = "/people"
    not_found_title: str = "Page not found"
    schema_block: int = 2
    follow_redirects: bool = False
    min_page_views: int = 100
    min_region_views: int = 5
    min_referral_sessions: int = 3
    engaged_seconds: int = 10
    rules: tuple[Rule, ...] = DEFAULT_RULES

    @property
    def goals(self) -> tuple[str, ...]:
        """The distinct event names that count as conversions."""
        names = (self.form_goal, self.download_goal, *self.other_goals)
        return tuple(dict.fromkeys(name for name in names if name))


def parse_sites(toml_text: str) -> tuple[Site, ...]:
    """Parse the sites in a TOML settings file, primary site first."""
    settings = tomllib.loads(toml_text)
    entries = settings.get("sites")
    if not entries:
        raise ValueError("The settings name no site: add at least one [[sites]] table.")
    rules = parse_rules(settings.get("attribution", [])) or DEFAULT_RULES
    return tuple(
        Site(
            **{**entry, "other_goals": tuple(entry.get("other_goals", ()))}, rules=rules
        )
        for entry in entries
    )


def configured_sites(
    spark: SparkSession, example: str = "example_sites.toml"
) -> tuple[Site, ...]:
    """Load sites from the file set in `spark.pagetide.settings`, falling back to a packaged example if unset."""
    path = spark.conf.get(SETTINGS_KEY, None)
    return parse_sites(
        Path(path).read_text(encoding="utf-8") if path else _read_resource(example)
    )
