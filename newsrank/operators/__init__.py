"""DataFrame to DataFrame steps that the jobs in ``newsrank.plans`` chain."""
