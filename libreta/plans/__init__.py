"""The named models and reports, as DataFrame -> DataFrame functions."""
