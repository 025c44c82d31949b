"""Network-wide analysis of a published connection summary."""
