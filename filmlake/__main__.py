from filmlake.cli import main

main()
