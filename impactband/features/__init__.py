"""Feature blocks that are fitted on training papers and then applied to any rows."""
