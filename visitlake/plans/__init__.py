"""Query plans: each function takes the source tables and run parameters and
returns a lazy DataFrame; nothing is collected to the driver."""
