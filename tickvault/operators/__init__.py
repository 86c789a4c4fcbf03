"""Relational operators over bars, trades, profiles, watchlists and messages."""
