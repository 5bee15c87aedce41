"""Jobs composed from the operators: the fact table build, reports, loads and the full ETL run."""
