"""The player-season mart, the input views for the studies, and reports built directly on the mart."""
