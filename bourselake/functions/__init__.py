"""Scalar helpers: column expressions and two small decoders that run on executors."""
