"""Column, type and constraint definitions for the flat export and the star schema."""
