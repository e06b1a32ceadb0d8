"""Collection readers and staging of intermediate results on shared cluster storage."""
