"""Reading inputs and stored layouts: line tables, manifest, cohort tagging, headers, store."""
