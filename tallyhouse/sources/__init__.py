"""Data sources and sinks: the paginated API client, page parsing and warehouse storage layers."""
