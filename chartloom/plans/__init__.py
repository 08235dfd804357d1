"""Jobs with side effects: staging, loading, landing and end-to-end runs.
Each job plans its DataFrames with the operators, writes its outputs under
the dataset's work folder and returns the rows it reports."""
