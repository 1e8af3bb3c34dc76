"""DataFrame transformations: filters, ordered scans, histories and reports."""
