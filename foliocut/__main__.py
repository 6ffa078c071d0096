from foliocut.cli import main

main()
