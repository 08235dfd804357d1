"""chartloom: Spark jobs for a daily music-chart warehouse.

The package turns raw regional chart files, catalogue JSON documents and saved
fan-site pages into typed, deduplicated warehouse tables and the analyses built
on them (streams per region, top tracks and artists, genre shares).  Every job
is a DataFrame plan; Python runs only inside Arrow-batched tasks that parse HTML
or call an external fetcher.
"""

__version__ = "0.1.0"
