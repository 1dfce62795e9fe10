"""Load plans and their state: the checkpoint table, versioned targets and the loads themselves."""
