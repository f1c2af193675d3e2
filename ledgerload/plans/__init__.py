"""ETL jobs: loads, exports, merges and the pipelines that combine them."""
