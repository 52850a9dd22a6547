"""DataFrame-to-DataFrame analyses, one module per subject."""
