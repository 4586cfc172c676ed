"""Rail domain logic as DataFrame transformations. Callers supply paths and reference times."""
