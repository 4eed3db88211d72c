"""End-to-end loads: files in, star or lookup tables out, one module per load profile."""
