"""Runnable jobs that read inputs, apply the plans, write outputs and report the results."""
