"""Column expressions shared by the cleaning, modelling and report steps."""
