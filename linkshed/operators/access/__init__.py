"""Hub accessibility and network-wide analyses of a connection summary."""
