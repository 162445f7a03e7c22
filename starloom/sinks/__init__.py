"""Writers: append-only warehouse targets, delimited export, and the star loader."""
