"""Readers that turn raw line tables into typed, ordered DataFrames."""
