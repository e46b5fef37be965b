-- The years that the backfills load.
SELECT unnest([2022, 2023, 2024, 2025, 2026]) AS load_year
