"""Reading input tables, checkpointing intermediate results and publishing new versions."""
