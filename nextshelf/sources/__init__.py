"""Readers and writers: input tables, CSV and JSON exports, and safely published output."""
