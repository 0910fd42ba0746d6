"""Learned match outcome models and their backtest."""
