"""Column expressions shared by the jobs: clock times, text folding, label maps."""
