WITH seeds AS $eligible_pages
SELECT * FROM $described_seeds
