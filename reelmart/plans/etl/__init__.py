"""Lake-to-warehouse ETL: cleaning, full refreshes, bulk loads and incremental merges."""
