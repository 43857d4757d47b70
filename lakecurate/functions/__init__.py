"""Column expressions shared by the jobs: parsers, decoders and key normalizers."""
