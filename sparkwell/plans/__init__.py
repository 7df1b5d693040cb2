"""The analyses, one module per domain: trips, faults and KPIs, cycles and signals,
dampers, and the cohort study with its statistics."""
