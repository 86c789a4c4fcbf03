"""Runnable jobs: each reads a folder of tables, chains operators and sinks."""
