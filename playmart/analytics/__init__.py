"""Analytics reports on song popularity, listening times, listener behavior and play sequences.

Functions that take `facts` accept the stored `songplays` table; those that take `events` accept the staged log.
"""
