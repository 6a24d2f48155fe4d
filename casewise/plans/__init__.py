"""Jobs over an export folder: each takes a session and the folder, returns a DataFrame."""
