"""Plans that analyse access to one hub, or to all hubs at once, from a published connection summary."""
