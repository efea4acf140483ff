-- using edition = legacy_edition
SELECT * FROM price_comparison_report
