from eventkeep.cli import main

main()
