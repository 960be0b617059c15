"""Readers for raw formats and catalog table helpers."""
