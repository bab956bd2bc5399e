"""The jobs: cleaning, analytical queries, derived analytics, validation, loading and reports."""
