"""Batch jobs that read sources and save results. Each is safe to rerun after an interruption."""
