"""Table builders, loaders, analyses, data-quality checks and reports."""
