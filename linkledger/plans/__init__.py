"""Jobs over a landed folder: each wires sources and operators into one plan
and returns the job's result as a DataFrame."""
