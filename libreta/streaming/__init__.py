"""Structured Streaming jobs that keep the ledgers and the P&L current."""
