"""Readers and writers for the lake's sources and layers."""
