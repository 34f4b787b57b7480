"""Reading the shop tables with declared schemas, and versioned snapshots."""
