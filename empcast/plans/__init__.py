"""Jobs wired to a folder of input tables: each takes a session and the folder, returns a DataFrame."""
