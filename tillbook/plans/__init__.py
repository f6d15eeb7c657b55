"""Runnable jobs: a data folder in, a result DataFrame (and stored tables) out."""
