"""DataFrame -> DataFrame operators reused by the jobs in ``crashlens.plans``."""
