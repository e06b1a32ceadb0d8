"""Row-level helpers: column expressions and decoders that have no Spark built-in."""
