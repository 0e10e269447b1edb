"""Spark SQL expressions shared by batch and streaming jobs."""
