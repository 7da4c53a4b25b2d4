"""The warehouse tables and reports, each a function of (spark, input_dir) returning a DataFrame."""
