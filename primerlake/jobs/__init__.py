"""Jobs that populate the lake. They share data only through it, and each is safe to rerun."""
