"""Jobs: operators wired to the shop tables of a folder, plus batch workflows."""
