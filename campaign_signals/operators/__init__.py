"""DataFrame-to-DataFrame steps: checks, flattening, versions, reports and digest figures."""
