"""Readers that parse landed files, stored API responses and web pages into typed rows."""
