"""Read-only audits and reports over the warehouse tables."""
