"""Readers for exports, requests and tables, and writers for publishing results."""
