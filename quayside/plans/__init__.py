"""Batch jobs that move data from one stage to the next, or maintain a stage."""
