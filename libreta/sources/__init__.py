"""Readers for landed tabs and sheet grids, and the lake's stored tables."""
