"""The study: code lists, infant and delivery builds, person-year builds, reports and profiles."""
