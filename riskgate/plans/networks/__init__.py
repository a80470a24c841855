"""Graph analysis of links between users, devices, IP addresses and locations."""
