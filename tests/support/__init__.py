"""Test data builders and the simple, unoptimized reference implementations used to verify the queries."""
