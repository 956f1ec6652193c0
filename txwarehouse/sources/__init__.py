"""Readers for the operational sources and writers for exports."""
