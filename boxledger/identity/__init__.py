"""Vehicle identity resolution using plates, plate hashes and the vehicle registry."""
